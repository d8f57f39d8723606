"""Landing folder processing: download plan parsing, checksum verification and policy extract ingestion.

Landed files are passed as a file set (see ``sources.folders``), so they can come from a table or a real folder.
"""
