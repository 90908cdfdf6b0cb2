"""DataFrame-to-DataFrame operators of the feed: validation, dedup, transforms, comparison and reports."""
