"""Job entry points: each takes (spark, folder) and reads the raw tables stored in that folder."""
