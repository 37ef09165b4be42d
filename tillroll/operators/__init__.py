"""The analyses, each a function from DataFrames to a DataFrame.

catalog (one row per product), reports (sales reports), baskets (baskets,
itemsets, rules, pairs), ratings (shop-product ratings and the holdout split),
recommend (ALS recommender), quality (data checks), approx (sketches).
"""
