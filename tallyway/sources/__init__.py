"""I/O for text files, record formats, typed tables and scratch storage."""
