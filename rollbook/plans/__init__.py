"""Jobs for each pipeline layer, from CSV exports through Bronze, Silver and Gold to the report."""
