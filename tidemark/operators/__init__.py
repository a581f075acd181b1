"""DataFrame operators for change capture, decoding, table rules, change
history and warehouse loading."""
