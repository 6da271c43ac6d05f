"""Source file readers and data lake I/O."""
