"""Spark-native cleaning, de-duplication and reporting for app-catalog listings.

Every public function is a lazy DataFrame transformation or a job built from
them; nothing collects rows to the driver or changes a session setting.
"""

__all__ = ["schema"]
