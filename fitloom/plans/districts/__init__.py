"""Jobs on census districts and their house values."""
