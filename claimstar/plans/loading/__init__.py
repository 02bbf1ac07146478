"""Jobs for converting files and for loading and maintaining the star schema."""
