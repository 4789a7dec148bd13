"""Jobs on customers, suppliers and their orders."""
