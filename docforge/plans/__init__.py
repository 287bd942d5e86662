"""End-to-end flows and reports over the change log and the attachment store."""
