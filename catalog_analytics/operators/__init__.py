"""Generic DataFrame operators; they take column names and know no app schema."""
