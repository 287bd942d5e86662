"""Change-record sources and the attachment store."""
