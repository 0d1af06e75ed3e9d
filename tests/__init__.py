"""Library tests. Sample exports are read from the directory set in TEST_DATA_DIR."""
