"""Run user queries against the register with Spark SQL."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame

from aidlake.schema import TABLES, Register

PREVIEW_ROWS = 10

YEARLY_AID_TOTAL = """
SELECT anno, sum(elemento_di_aiuto) AS total FROM strumenti GROUP BY anno ORDER BY anno
"""

# Aid per year, regulation and objective, counting each aid and each distinct instrument once.
# Adding a hash to the join keys lets Spark split skewed keys; see operators.partitioning.skew_join.
TOTALS_BY_REGULATION = """
WITH recipients AS (
    SELECT DISTINCT anno, car, cor, nullif(codice_fiscale_beneficiario, '') AS beneficiary
    FROM aiuti
),
granted AS (
    SELECT DISTINCT anno, cod_regolamento, cod_obiettivo, id_componente_aiuto
    FROM componenti c
    SEMI JOIN (SELECT DISTINCT anno, car, cor FROM recipients) a
      ON xxhash64(c.cor_aiuto) = xxhash64(a.cor)
     AND c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
),
purposes AS (
    SELECT DISTINCT anno, cod_regolamento, cod_obiettivo, car_aiuto AS car, cor_aiuto AS cor
    FROM componenti
),
component_values AS (
    SELECT anno, id_componente_aiuto,
           sum(if(abs(elemento_di_aiuto) < 'inf'::double, elemento_di_aiuto, 0)) AS aid_element,
           sum(if(abs(importo_nominale) < 'inf'::double, importo_nominale, 0)) AS nominal
    FROM (SELECT DISTINCT * FROM strumenti)
    GROUP BY anno, id_componente_aiuto
),
figures AS (
    SELECT anno, cod_regolamento, cod_obiettivo,
           count(DISTINCT (car, cor)) AS aids, count(DISTINCT beneficiary) AS beneficiaries,
           0 AS aid_element, 0 AS nominal
    FROM purposes JOIN recipients USING (anno, car, cor)
    GROUP BY anno, cod_regolamento, cod_obiettivo
    UNION ALL
    SELECT g.anno, cod_regolamento, cod_obiettivo, 0, 0, aid_element, nominal
    FROM granted g
    JOIN component_values v
      ON xxhash64(g.id_componente_aiuto) = xxhash64(v.id_componente_aiuto)
     AND g.anno = v.anno AND g.id_componente_aiuto = v.id_componente_aiuto
)
SELECT anno, cod_regolamento, cod_obiettivo,
       max(aids) AS aids, max(beneficiaries) AS beneficiaries,
       sum(aid_element) AS aid_element, sum(nominal) AS nominal
FROM figures
GROUP BY anno, cod_regolamento, cod_obiettivo
"""

# Each instrument type's share of the total nominal amount per region.
INSTRUMENT_SHARES_BY_REGION = """
WITH regional_components AS (
    SELECT DISTINCT regione_beneficiario, c.anno, id_componente_aiuto
    FROM componenti c
    JOIN (SELECT DISTINCT anno, car, cor, regione_beneficiario FROM aiuti) a
      ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
),
component_amounts AS (
    SELECT anno, id_componente_aiuto, cod_strumento,
           count(*) AS instruments, sum(importo_nominale) AS nominal
    FROM (SELECT DISTINCT * FROM strumenti)
    WHERE importo_nominale > 0 AND importo_nominale < 'inf'::double
    GROUP BY anno, id_componente_aiuto, cod_strumento
),
regional_amounts AS (
    SELECT regione_beneficiario, cod_strumento,
           sum(instruments)::bigint AS instruments, sum(nominal) AS nominal
    FROM regional_components JOIN component_amounts USING (anno, id_componente_aiuto)
    GROUP BY regione_beneficiario, cod_strumento
)
SELECT *, nominal / sum(nominal) OVER (PARTITION BY regione_beneficiario) AS regional_share
FROM regional_amounts
"""


class QueryError(ValueError):
    """Raised when a query is neither a valid SQL statement nor a valid predicate."""


def run_query(
    register: Register, table: str, text: str | None = None, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview a table, filter it, or run a full SQL statement.

    Without ``text``, return up to ``limit`` arbitrary rows; the limit applies only to previews.
    If ``text`` parses as a statement, run it unchanged with the tables it references registered
    as temp views. Otherwise treat it as a WHERE predicate, which may end in ORDER BY or LIMIT.
    """
    df = register.table(table)
    if not (text and text.strip()):
        return df.limit(limit)
    df.createOrReplaceTempView(table)
    for name in (TABLES.keys() - {table}) & set(re.findall(r"\w+", text.lower())):
        register.table(name).createOrReplaceTempView(name)
    parse_errors = []
    for statement in (text, f"SELECT * FROM {table} WHERE {text}"):
        try:
            return df.sparkSession.sql(statement)
        except ParseException as error:
            parse_errors.append(str(error))
        except AnalysisException as error:
            raise QueryError(str(error)) from error
    raise QueryError("as a statement: {}\nas a condition: {}".format(*parse_errors))
