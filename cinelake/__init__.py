"""cinelake: a Spark-native lakehouse and recommender for movie-ratings data.

Raw delimited text files and broker messages land in bronze, are typed into
silver tables, modelled as a gold star schema, analysed, and used to train a
like-model that ranks unseen movies for every user.  Everything is expressed
with DataFrames, Spark SQL, Structured Streaming and MLlib.
"""

__version__ = "0.1.0"
