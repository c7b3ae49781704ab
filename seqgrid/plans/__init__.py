"""Query plan building blocks that keep work distributed across the cluster under data skew."""
