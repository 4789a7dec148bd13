"""Jobs for the labelled two-moons and Swiss roll datasets."""
