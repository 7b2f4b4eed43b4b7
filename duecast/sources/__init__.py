"""File and table readers, and output writers that tolerate failures and reruns."""
