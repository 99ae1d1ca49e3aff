"""DataFrame transformations that are independent of layers and configs."""
