"""Data I/O: file formats, declared schemas, decoders and table storage."""
