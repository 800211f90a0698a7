"""People who are probably in the customer dimension more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.groups import linked_groups


def similar_names(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all rows (``customer_id``, ``birth_date``, ``name``) with one birth date whose names
    differ by at most one character.

    Names that differ in one place are equal without it, and a name with one character more is equal to the other one
    without that character. So each name is written once for each character left out, and meets others by equality: no
    two names are compared, however many share a birth date. All names that meet link to the least id among them.
    """
    def form(place, text, meets: bool):
        return F.struct(place.alias("place"), text.alias("form"), F.lit(meets).alias("meets"))

    def without(i):
        return F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))

    places = F.sequence(F.lit(1), F.length("name"))
    forms = names.select("customer_id", "birth_date", F.explode(F.concat(
        F.array(form(F.lit(0), F.col("name"), True)),
        F.transform(places, lambda i: form(i, without(i), True)),
        F.transform(places, lambda i: form(F.lit(0), without(i), False)))).alias("as")) \
        .select("customer_id", "birth_date", "as.*")
    key = ["birth_date", "place", "form"]
    # At place 0 stand whole names, and shortened ones that link to a whole name but not to each other.
    # Names differ, so few share a form: each group fits its task, and the forms are shuffled only once.
    least = F.min(F.when(F.col("meets"), F.col("customer_id"))).over(Window.partitionBy(*key))
    return forms.withColumn("least", least).where("customer_id != least").select(F.col("customer_id").alias("a"), F.col("least").alias("b"))


def likely_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids that probably stand for one person, with the smallest id of their group and its size.

    Two ids match if they share a birth date and nearly the same full name: letter case aside, one character may be
    missing, added or different. Ids linked through others are in one group. Rows without a birth date or without a
    first or last name match nothing; an id with several rows matches by any of them.
    """
    name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    people = customers.where("birth_date is not null and first_name != '' and last_name != ''") \
        .select("customer_id", "birth_date", name.alias("name"))
    # Equal names link to one id first, and only that one looks for similar names.
    first = people.groupBy("birth_date", "name").agg(F.min("customer_id").alias("first"))
    same = people.join(first, ["birth_date", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    links = same.where("a != b").union(similar_names(first.withColumnRenamed("first", "customer_id")))
    groups = linked_groups(links)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("customer_id"), "group_id", "group_size")
