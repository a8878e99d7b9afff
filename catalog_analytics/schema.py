"""Column names and fixed values shared by the listing jobs."""

from __future__ import annotations

# The 13 fields of a catalog record, in CSV order, under our column names.
RAW_COLUMNS = (
    "app", "category", "rating", "reviews", "size", "installs", "pay_type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
)

# Raw listings carry the crawl time as a 14th column.
CRAWL_TIME = "crawled_at"
LISTING_COLUMNS = RAW_COLUMNS + (CRAWL_TIME,)

# Display columns the cleaning stage removes.
DISPLAY_COLUMNS = ("size", "content_rating", "genres", "pay_type")

# Names the SQL reports use for the version columns.
REPORT_NAMES = {"current_ver": "current_version", "android_ver": "android_version"}

# The nine columns of a typed listing, in output order.
TYPED_COLUMNS = (
    "app", "category", "rating", "reviews", "installs", "price", "last_updated",
    "current_version", "android_version",
)

TYPED_DDL = (
    "app string, category string, rating float, reviews int, installs bigint, price int, "
    "last_updated date, current_version string, android_version string"
)

# The entity key: one latest row per exact app text.
APP_KEY = "app"

# Order that picks an app's latest row: all descending, NULLs last.  The version
# is compared as text, so 'Varies with device' > 'NaN' > '9.0' > '10.0'.  The
# trailing columns only make ties deterministic.
LATEST_ORDER = (
    "current_version", "last_updated", "reviews", "category", "rating", "installs",
    "price", "android_version",
)

# Columns on which two typed rows count as duplicates of each other.
DUPLICATE_KEYS = ("app", "category", "rating", "reviews", "installs", "price", "android_version")

# Category value left behind by records that lost their category field.
SHIFTED_CATEGORY = "1.9"

# The header line of a catalog CSV file, as delivered.
CSV_HEADER = (
    "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,"
    "Last Updated,Current Ver,Android Ver"
)

# Report cut-offs: apps are stale when not updated in the five years before AS_OF.
STALE_AS_OF = "2018-07-31"
STALE_YEARS = 5
