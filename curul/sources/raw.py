"""Schemas and reader for the raw tables. Each keeps its Spanish source name and is stored as ``<name>.parquet``."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curul.session import session_for_dense_table
from curul.sources.warehouse import Warehouse
from curul.sources.workbooks import Workbooks

_COUNT_COLUMNS_DDL = """presentes int, ausentes int, licencias int, otros int, votos_si int, votos_no int, abstenciones int,
    total int"""

SCHEMAS = {
    # A candidacy from one of the two election files.
    "candidato": """hoja_vida_id bigint, fuente string, id_dni string, id_ce string, id_nombres string,
        id_apellido_paterno string, id_apellido_materno string, id_sexo string, nacimiento_fecha string,
        postula_ubigeo string, postula_distrito string, postula_anio int, posicion int, cargo_nombre string,
        org_politica_nombre string, expediente_estado string""",
    # An entry in a candidate's CV; ``seccion`` identifies the section.
    "declaracion": """hoja_vida_id bigint, seccion string, tipo string, descripcion string, anio int,
        concluyo boolean, valor decimal(15,2), total_publico decimal(15,2), total_privado decimal(15,2)""",
    # A record from one of four supplementary candidate files; ``archivo`` identifies the source file.
    "antecedente": """hoja_vida_id bigint, archivo string, nombre string, partido string, experiencia_privada int,
        experiencia_publica int, delito string, procesos int, tipo string, fallo string, designado string,
        inmuebles_total string, muebles_total string, deuda_sunat string, aportes_electorales string,
        procesos_electorales_participados int, procesos_electorales_ganados int, papeletas_sat int,
        licencia_conducir string, sancion_servir_registro string, sancion_servir_institucion string""",
    # A party membership or a previous candidacy; ``registro`` identifies the record type.
    "militancia": """dni string, registro string, org_politica string, afiliacion_inicio string,
        afiliacion_cancelacion string, vigente boolean, proceso_electoral string, cargo string, elegido boolean""",
    # A bill.
    "proyecto_ley": """id string, numero bigint, periodo string, numero_periodo string, legislatura string,
        presentacion_fecha string, proponente string, grupo_parlamentario string, ultimo_estado string,
        ultima_comision string, titulo string, sumilla string, iniciativas_agrupadas array<string>""",
    # An event in a bill's history. Here and below, ``recibido`` is the time the row was received.
    "seguimiento": """proyecto_ley_id string, fecha string, detalle string, comision string, estado string,
        recibido timestamp_ntz""",
    # A signature on a bill.
    "firmante": "proyecto_ley_id string, congresista string, firmante_tipo string",
    # A plenary sitting.
    "plenos": """filename string, periodo_parlamentario string, periodo_anual string, legislatura string,
        fecha string, titulo string, paginas int""",
    # The totals for a roll call (an attendance check or a vote).
    "acta_resultado": f"""fecha string, hora string, tipo string, periodo_parlamentario string,
        periodo_anual string, legislatura string, quorum int, asunto string, presidente string, etiquetas string,
        {_COUNT_COLUMNS_DDL}, recibido timestamp_ntz""",
    # The totals for one parliamentary group in a roll call.
    "acta_grupo": f"""fecha string, hora string, tipo string, grupo_parlamentario string,
        grupo_parlamentario_descripcion string, {_COUNT_COLUMNS_DDL}, recibido timestamp_ntz""",
    # One member's mark (vote or attendance status) in a roll call.
    "acta_congresista": """congresista string, fecha string, hora string, tipo string, grupo_parlamentario string,
        resultado string, recibido timestamp_ntz""",
    # A row from a manually maintained spreadsheet.
    "hoja_fila": "libro string, hoja string, fila int, celdas array<string>",
}


class RawData(Mapping[str, DataFrame]):
    """Raw tables keyed by name, read from a folder of Parquet tables or from a warehouse populated by ingestion.

    The DataFrames use ``self.spark``, whose partition sizes are tuned for the marks table, by far the largest.
    """

    def __init__(self, spark: SparkSession, path: str):
        warehouse = Warehouse(spark, path)
        self._published = warehouse.current()
        marks_paths = filter(
            warehouse.folder.exists, self._entries_of("acta_congresista")
        )
        self.spark = session_for_dense_table(
            spark, sum(map(warehouse.folder.size_of, marks_paths))
        )
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                *self.paths_of(name)
            )
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def paths_of(self, name: str) -> list[str]:
        """Return the full paths of a table's data file or folders."""
        return [
            self._published.warehouse.folder.path_of(entry)
            for entry in self._entries_of(name)
        ]

    @cached_property
    def sheets(self) -> Workbooks:
        """The manually maintained spreadsheets."""
        return Workbooks(self["hoja_fila"])

    def side_file(self, name: str) -> DataFrame:
        """Return the rows of one supplementary file: ``electos``, ``experiencia``, ``sentencias`` or ``data_ec``."""
        return self["antecedente"].filter(col("archivo") == name)

    def _entries_of(self, name: str) -> list[str]:
        return (
            list(self._published.files[name].folders)
            if name in self._published
            else [f"{name}.parquet"]
        )
