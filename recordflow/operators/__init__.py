"""Catalogue-independent DataFrame operators, each designed to handle data skew from hot keys."""
