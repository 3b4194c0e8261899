"""Distributed training and scoring of gradient-boosted trees and random forests on Spark.

Training rows stay in their partitions. One job per tree level aggregates gradient histograms for all active trees,
across classes, folds and models. Only the smaller of two sibling nodes is aggregated, and only the nonzero entries of
sparse features. Split finding also runs on the executors, so only the best splits are collected to the driver.
"""
