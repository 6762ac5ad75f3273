"""Column expressions: codecs for the message, response and plan formats, and checked casts."""
