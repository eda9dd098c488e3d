"""Train, tune and apply one model per forecast horizon.

Spark bins or scales the training rows and packs them into blocks of bounded size. Tasks process
each block with NumPy, and only histograms, weights and scores leave the executors.
"""
