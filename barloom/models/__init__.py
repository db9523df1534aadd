"""Gradient-boosted trees and the classifier and ranker built on them."""
