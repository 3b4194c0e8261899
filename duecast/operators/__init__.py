"""DataFrame operators that return exact results and keep partitions balanced under key skew."""
