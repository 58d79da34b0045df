"""Histogram-based decision trees, random forests and boosted trees.

MLlib's trees lack most of the hyperparameters tuned here: leaf regularisation, a maximum leaf count, a minimum split
size, cost-complexity pruning, depths beyond 30 and class weights per bootstrap sample. They also fit one model at
a time, whereas a hyperparameter search benefits from sharing each pass over the data across many models.

``bagging`` and ``boosting`` define the learners, ``growth`` selects the nodes to split, and ``binning`` discretises
the inputs. ``rows`` and ``passes`` run the Spark jobs for a single fit on the full dataset, with ``histograms`` as
the map side and ``splits`` as the reduce side. ``sampled_fits`` runs the fits for a hyperparameter search.
"""
