"""The national report, combining rate levels and cost changes for every state."""
