"""Column expressions: envelope decoding, time conversion, text cleaning, attachments."""
