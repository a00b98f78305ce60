"""DataFrame -> DataFrame operators over trades, books and feeds."""
