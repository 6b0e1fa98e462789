"""Jobs for the serving catalog: vector indexing, maintenance and recipe relationship analysis."""
