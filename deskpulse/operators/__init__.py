"""DataFrame-to-DataFrame operators of the call and ticket reports."""
