"""Jobs that incrementally merge new batches into existing tables instead of rebuilding them."""
