"""Change logs read as streams: seeds, volumes, late-row alerts and a streaming refresh."""
