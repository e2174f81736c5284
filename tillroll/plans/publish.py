"""Expose a built warehouse to SQL users."""

from pyspark.sql import DataFrame

from tillroll.models.catalog import MARTS
from tillroll.models.staging import STAGING_VIEWS
from tillroll.plans.build import compute_model_metrics, load_staging, load_models
from tillroll.plans.publication import Publication
from tillroll.storage.tables import Warehouse


def attach(warehouse: Warehouse) -> None:
    """Register a built warehouse's staging views and stored tables as temporary views."""
    for name, model in load_models(warehouse).items():
        model.createOrReplaceTempView(name)
    for name in set(warehouse.table_names()).difference(mart.name for mart in MARTS):
        warehouse.table(name).read().createOrReplaceTempView(name)


def publish_warehouse(warehouse: Warehouse, schema: str) -> None:
    """Publish a built warehouse to the catalog. Subsequent builds keep it up to date."""
    staging = load_staging(warehouse)
    publication = Publication.start(warehouse, schema)
    publication.show_staging(staging)
    for mart in MARTS:
        publication.show_mart(mart.name)


def compute_published_metrics(publication: Publication) -> DataFrame:
    """Eagerly compute control totals for all models, read from the catalog in a new session."""
    spark = publication.warehouse.spark
    new_session = spark.newSession()
    names = [*STAGING_VIEWS, *(mart.name for mart in MARTS)]
    models = {
        name: new_session.sql(f"TABLE {publication.schema}.{name}") for name in names
    }
    return spark.createDataFrame(compute_model_metrics(models).toArrow())
