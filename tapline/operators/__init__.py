"""Generic DataFrame -> DataFrame operators. They take column names as arguments."""
