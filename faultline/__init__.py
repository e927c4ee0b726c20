"""faultline: supervised learning on dirty test-floor tables, built on Spark.

The library turns raw production test records, uploaded CSV lines and plant
measurements into cleaned, split, standardized training sets; trains random
forests (MLlib) and small tanh/softmax networks (SGD with periodic parameter
averaging over data shards); and reports regression and classification
measures as DataFrames. Only statistics and model parameters reach the driver.
"""

__version__ = "0.1.0"
