"""Latent Dirichlet allocation as a sequence of Spark jobs.

Both algorithms make one pass over the stored count vectors per iteration: tasks distribute each
term count across the topics, and Spark sums the expected counts per term. Documents are never
shuffled during fitting, unless the model is too large to broadcast.

The update rules match MLlib's two optimizers. MLlib's estimator is not used because it cannot
initialize from given counts, resume, train on a stream or fit many groups at once, and because its
EM optimizer shuffles the whole document-term graph in every iteration.
"""
