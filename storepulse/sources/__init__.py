"""Reading the lake, the operational database and the feed; publishing reports."""
