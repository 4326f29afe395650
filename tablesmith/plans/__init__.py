"""Customer-attrition recipes: each function reads the account tables under a base folder
and returns the DataFrame its report or job produces."""
