"""Fixed schemas and the category texts shared by the feature jobs."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGON = T.ArrayType(T.ArrayType(POINT))

ESTABLISHMENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("business_name", T.StringType()),
    T.StructField("business_type", T.StringType()),
    T.StructField("rating_value", T.ShortType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("score_hygiene", T.ShortType()),
    T.StructField("score_structural", T.ShortType()),
    T.StructField("score_management", T.ShortType()),
    T.StructField("url", T.StringType()),
    T.StructField("pt", POINT),
])
ESTABLISHMENT_COLUMNS = [f.name for f in ESTABLISHMENTS.fields]

# Business types counted by the model features, matched by exact text.
RETAIL_BIG = "Retailers - supermarkets/hypermarkets"
RETAIL_SMALL = "Retailers - other"
BAR = "Pub/bar/nightclub"
SANDWICH = "Takeaway/sandwich shop"
RESTAURANT = "Restaurant/Cafe/Canteen"
COUNTED_TYPES = [RETAIL_BIG, RETAIL_SMALL, BAR, SANDWICH, RESTAURANT]

# The eight model features, in their usual order.
FEATURES = ["nb_retail_big", "nb_retail_small", "nb_bar", "nb_sandwich", "nb_restaurant",
            "nb_lt_3", "nb_restaurant_5", "avg_bar"]
COUNT_FEATURES = FEATURES[:7]

# Operators a scoring-model rule may use.
MODEL_OPS = ["is_null", "lt", "le", "gt", "ge", "else"]

# Limits of the base table's columns.
MAX_NAME_CHARS = 180
MAX_TYPE_CHARS = 180

# Earth constants: mean sphere radius for areas and distances, Web Mercator radius for
# projections, and metres per degree of the flat longitude/latitude plane.
SPHERE_RADIUS_M = 6_371_008.8
MERCATOR_RADIUS_M = 6_378_137.0
METRES_PER_DEGREE = 111_195.08
