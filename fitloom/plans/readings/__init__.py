"""Jobs for weather station temperature readings."""
