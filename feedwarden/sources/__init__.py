"""Readers for tables and landing files, and decoders that parse raw payloads into nested columns."""
