"""Jobs that process client and event data from a mobile care app."""
