"""Jobs on images of handwritten digits."""
