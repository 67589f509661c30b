"""The merged catalogue: record linkage of biomedical and registry works, and derived datasets."""
