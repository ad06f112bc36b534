"""Library tests, which generate their own data or read the tables in TEST_DATA_DIR."""
