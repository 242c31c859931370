"""DataFrame-in, DataFrame-out transforms, shared by the batch and the streaming jobs."""
