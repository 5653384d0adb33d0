"""Sources: folders and files landed by upstream systems."""
