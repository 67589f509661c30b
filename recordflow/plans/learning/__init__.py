"""Models that learn, from the source data, links and labels that rules cannot derive.

Each job holds out part of its labelled data, so that accuracy can be measured on examples it was
not trained on.
"""
