"""Jobs on ship passengers and their survival."""
