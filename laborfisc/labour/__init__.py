"""Bronze, silver and gold labour-market pipelines for wage gaps, occupations and job flows.

`jobs` contains the entry points. The other modules contain the transformations they use.
"""
