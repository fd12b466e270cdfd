"""Reading the listing tables, the landing folder and raw CSV lines."""
