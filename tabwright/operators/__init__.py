"""Generic DataFrame transformations. They work on any table and hard-code no dataset-specific columns."""
