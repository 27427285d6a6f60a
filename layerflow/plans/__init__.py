"""Feed and target specifications, layer jobs and the reports built on them."""
