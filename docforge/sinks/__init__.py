"""Writers for documents: replay-safe append and keyed upsert with delete markers."""
