"""DataFrame transformations shared by the batch reports and streaming jobs."""
