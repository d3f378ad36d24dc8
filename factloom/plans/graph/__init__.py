"""Jobs for the property graph of players, teams and games."""
