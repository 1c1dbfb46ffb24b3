"""DuckDB expressions shared by the DuckDB SQL of the plans.

They restate, in DuckDB's dialect, the validation and normalisation rules of
the Spark operators, so tests can compare both engines on the same tables.
"""

# Unicode white space: ASCII controls, separators (Z) and NEL, as Java's (?U)\s.
WS = r"[\s\v\pZ\x{85}]"


def strip(col: str) -> str:
    """Text stripped of Unicode white space at both ends."""
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def blank(col: str) -> str:
    """True when text is null, empty or only white space."""
    return f"({col} IS NULL OR regexp_matches({col}, '^{WS}*$'))"


ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def wall_clock(col: str) -> str:
    """ISO text as a timestamp with any zone suffix dropped; null if unparsable."""
    return (
        f"CASE WHEN regexp_matches({col}, '{ISO}') "
        f"THEN TRY_CAST(regexp_replace({col}, '{ZONE}', '') AS TIMESTAMP) END"
    )


def amount(col: str) -> str:
    """Plain decimal text as DECIMAL(15,2); null otherwise."""
    return (
        f"CASE WHEN regexp_matches({col}, '^-?[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST({col} AS DECIMAL(15,2)) END"
    )


def reason() -> str:
    """The first failed validation rule of a feed row, or null."""
    return f"""CASE
  WHEN {blank('id')} THEN 'missing_id'
  WHEN {blank('company_code')} THEN 'missing_company_code'
  WHEN status IS NULL THEN 'missing_status'
  WHEN ({amount('amount')}) IS NULL THEN 'bad_amount'
  WHEN ({wall_clock('created_at')}) IS NULL THEN 'bad_created_at'
  WHEN ({wall_clock('updated_at')}) IS NULL THEN 'bad_updated_at'
  WHEN payment_at IS NOT NULL AND ({wall_clock('payment_at')}) IS NULL THEN 'bad_payment_at'
END"""


def conformed() -> str:
    """Subquery of valid feed rows typed to the history's columns."""
    return f"""(SELECT id AS payment_id, {wall_clock('payment_at')} AS payment_at, company_code, status,
  {amount('amount')} AS amount, external_client_id,
  {wall_clock('created_at')} AS created_at, {wall_clock('updated_at')} AS updated_at
FROM payment_feed WHERE ({reason()}) IS NULL)"""


def deduped() -> str:
    """Subquery of the latest conformed version per payment key."""
    return f"""(SELECT payment_id, payment_at, company_code, status, amount, external_client_id, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id, company_code ORDER BY
  updated_at DESC NULLS LAST, payment_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
  external_client_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM {conformed()}) WHERE rn = 1)"""


def dimension() -> str:
    """Subquery of the company dimension."""
    return """(SELECT DISTINCT CAST(id AS VARCHAR) AS company_id, company_code, company_name, category_id,
  category_name, coalesce(is_top_biller, false) AS is_top_biller FROM company_feed)"""


def training(cutoff: str = "2026-08-01 00:00:00") -> str:
    """Training rows: current, created after the cutoff, with a payment time, joined to companies."""
    return f"""(SELECT h.payment_id, h.company_code, h.payment_at, h.amount, h.external_client_id,
  d.company_id, d.category_id, d.is_top_biller
FROM payment_history h JOIN {dimension()} d ON h.company_code = d.company_code
WHERE h.is_current AND h.created_at > TIMESTAMP '{cutoff}' AND h.payment_at IS NOT NULL)"""


def gaps() -> str:
    """Subquery of training rows with whole days since the company's previous payment."""
    return f"""(SELECT payment_id, company_code, company_id, payment_at,
  (epoch_us(payment_at) - epoch_us(lag(payment_at) OVER (PARTITION BY company_id
     ORDER BY payment_at, payment_id, company_code))) // 86400000000 AS days_since_last_payment
FROM {training()})"""


def interactions() -> str:
    """Subquery of training payments per (client, company)."""
    return f"""(SELECT external_client_id, company_id, count(*) AS n FROM {training()}
WHERE external_client_id IS NOT NULL GROUP BY ALL)"""


def co_occurrence() -> str:
    """Subquery of weighted company pairs."""
    return f"""(SELECT a.company_id, b.company_id AS other_company_id, sum(a.n * b.n)::BIGINT AS weight
FROM {interactions()} a JOIN {interactions()} b
  ON a.external_client_id = b.external_client_id AND a.company_id <> b.company_id
GROUP BY ALL HAVING sum(a.n * b.n) > 0)"""


def vectors() -> str:
    """Subquery of dense co-occurrence vectors in text order of company ids."""
    return f"""(WITH s AS (SELECT DISTINCT company_id FROM {training()}), c AS {co_occurrence()}
SELECT a.company_id, list(coalesce(c.weight, 0)::BIGINT ORDER BY b.company_id) AS co_occurrence_vector
FROM s a CROSS JOIN s b
LEFT JOIN c ON c.company_id = a.company_id AND c.other_company_id = b.company_id
GROUP BY a.company_id)"""


def features() -> str:
    """Subquery of company feature records."""
    return f"""(WITH t AS {training()},
a AS (SELECT company_id, sum(amount)::DOUBLE / count(*) AS average_amount,
        first(category_id ORDER BY payment_at, payment_id, company_code) FILTER (WHERE category_id IS NOT NULL) AS category_id,
        first(is_top_biller ORDER BY payment_at, payment_id, company_code) FILTER (WHERE is_top_biller IS NOT NULL) AS is_top_biller
      FROM t GROUP BY company_id),
f AS (SELECT company_id, coalesce(avg(days_since_last_payment)::DOUBLE, 0.0) AS average_frequency FROM {gaps()} GROUP BY 1)
SELECT a.company_id, a.average_amount, f.average_frequency, a.category_id, a.is_top_biller, v.co_occurrence_vector
FROM a JOIN f USING (company_id) JOIN {vectors()} v USING (company_id))"""


def index() -> str:
    """Subquery of the vector index."""
    return f"""(SELECT company_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS norm, vector_dimension
FROM (SELECT company_id,
  list_concat([coalesce(category_id, 0)::DOUBLE], list_transform(co_occurrence_vector, lambda x: x::DOUBLE),
              [average_amount, average_frequency, CASE WHEN is_top_biller THEN 1.0 ELSE 0.0 END]) AS embedding,
  (len(co_occurrence_vector) + 4)::INTEGER AS vector_dimension
FROM {features()}))"""


def paid() -> str:
    """Subquery of distinct (client, company) over current history."""
    return f"""(SELECT DISTINCT h.external_client_id, d.company_id
FROM payment_history h JOIN {dimension()} d ON h.company_code = d.company_code
WHERE h.is_current AND h.external_client_id IS NOT NULL)"""


def profiles() -> str:
    """Subquery of client profiles (element-wise mean embeddings)."""
    return f"""(SELECT external_client_id, list(x ORDER BY pos) AS profile FROM (
  SELECT external_client_id, pos, avg(x) AS x FROM (
    SELECT p.external_client_id, unnest(i.embedding) AS x, generate_subscripts(i.embedding, 1) AS pos
    FROM {paid()} p JOIN {index()} i USING (company_id)) GROUP BY ALL) GROUP BY 1)"""


def scored(k: int = 5, exclude_paid: bool = False) -> str:
    """Subquery of each profile's top-k companies by cosine, optionally excluding paid ones."""
    excluded = f"AND NOT EXISTS (SELECT 1 FROM {paid()} q WHERE q.external_client_id = p.external_client_id AND q.company_id = i.company_id)" if exclude_paid else ""
    return f"""(SELECT external_client_id, rank::INTEGER AS rank, company_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY external_client_id ORDER BY round(cosine, 9) DESC, company_id) AS rank FROM (
    SELECT p.external_client_id, i.company_id,
      CASE WHEN sqrt(list_dot_product(p.profile, p.profile)) * i.norm > 0
           THEN list_dot_product(p.profile, i.embedding) / (sqrt(list_dot_product(p.profile, p.profile)) * i.norm)
           ELSE 0.0 END AS cosine
    FROM {profiles()} p CROSS JOIN {index()} i WHERE TRUE {excluded}))
WHERE rank <= {k})"""
