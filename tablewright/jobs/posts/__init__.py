"""Jobs for social media posts, delivered as nested or JSON messages that may be late or duplicated."""
