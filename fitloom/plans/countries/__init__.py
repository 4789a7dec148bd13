"""Jobs on well-being indicators and GDP by country."""
