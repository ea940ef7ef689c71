"""DuckDB SQL fragments that state what the jobs compute, for cross-engine tests.

Each job module composes its reference query from these pieces as a
top-level ``*_SQL`` constant.  They run over views named after the tables
(``ratings``, ``user_vectors``, ...) and compute by brute force: every
candidate is enumerated and sorted, which is what the Spark plans avoid.
"""

VALID = ("select * from ratings "
         "where item_id is not null and rating is not null and not isnan(rating)")

# The seeded hash split: first 8 hex digits of md5('seed:user:item'), mod 10000, below 8000 is train.
SPLIT = ("select *, case when ((concat('0x', substr(md5(concat_ws(':', 0, user_id, item_id)), 1, 8)))::bigint"
         " % 10000) < 8000 then 'train' else 'test' end as side from {src}")

# One row per pair: latest rated_at (NULL oldest), then highest rating.
DEDUPED = ("select user_id, item_id, rating, rated_at from ("
           "select *, row_number() over (partition by user_id, item_id "
           "order by rated_at desc nulls last, rating desc) as _rn from {src}) where _rn = 1")

USABLE_USERS = ("select user_id, features as uf from user_vectors "
                "where features is not null and len(features) > 0")
USABLE_ITEMS = ("select item_id, features as itf from item_vectors "
                "where features is not null and len(features) > 0")

# Valid ratings and the two sides of the hash split.
SPLIT_CTES = f"""
valid as ({VALID}),
split as ({SPLIT.format(src="valid")}),
train as (select * from split where side = 'train'),
test as (select * from split where side = 'test')
"""

# Test rows joined to the vectors in user_vectors and item_vectors.
SCORE_CTES = f"""
uv as ({USABLE_USERS}),
iv as ({USABLE_ITEMS}),
jap as (select t.user_id, t.item_id, t.rating, list_sum(list_transform(list_zip(uv.uf, iv.itf), lambda x: x[1] * x[2])) as prediction
        from test t join uv using (user_id) join iv using (item_id))
"""

JAP_CTES = SPLIT_CTES + "," + SCORE_CTES

KS = "ks as (select range::int as k from range({lo}, {hi} + 1))"

# Held-out per (user, k) from jap.
HELDOUT_CTES = """
hr as (select user_id, rating,
         row_number() over (partition by user_id order by prediction desc, item_id asc, rating desc) as pos,
         row_number() over (partition by user_id order by rating desc) as ipos
       from jap),
hpu as (select hr.user_id, ks.k,
          sum(case when pos <= ks.k then rating / log2(pos + 1) else 0 end) as dcg,
          sum(case when ipos <= ks.k then rating / log2(ipos + 1) else 0 end) as idcg,
          sum(case when pos <= ks.k and rating >= 4.0 then 1 else 0 end) as hits,
          sum(case when pos <= ks.k then 1 else 0 end) as shown
        from hr cross join ks group by hr.user_id, ks.k),
hpv as (select user_id, k, dcg,
          case when idcg <> 0 then dcg / idcg end as ndcg,
          hits::double / shown as precision
        from hpu)
"""

HELDOUT_REPORT = """
select 'ndcg' as metric, 'held_out' as protocol, ks.k,
       (select avg(coalesce(ndcg, 0)) from hpv where hpv.k = ks.k) as value from ks
union all
select 'precision', 'held_out', ks.k,
       (select avg(precision) from hpv where hpv.k = ks.k) from ks
"""

# Catalog per (user, k): users in train and test, candidates = catalog minus train,
# prediction = dot product or 0.0, gain = deduplicated test rating or 0.0.
CATALOG_CANDIDATES = """
cu as (select distinct user_id from train where user_id in (select user_id from test)),
cat as (select item_id, features from item_vectors),
seen as (select distinct user_id, item_id from train),
cand as (
  select cu.user_id, cat.item_id,
         coalesce(case when u.features is not null and len(u.features) > 0
                        and cat.features is not null and len(cat.features) > 0
                       then list_sum(list_transform(list_zip(u.features, cat.features), lambda x: x[1] * x[2])) end, 0.0) as prediction
  from cu cross join cat
  left join user_vectors u on u.user_id = cu.user_id
  left join seen s on s.user_id = cu.user_id and s.item_id = cat.item_id
  where s.user_id is null),
"""

# The same values from candidates that are already scored, in cand.
SCORED_CATALOG_CTES = """
tt as ({deduped_test}),
lab as (select c.user_id, c.item_id, c.prediction, coalesce(tt.rating, 0.0) as gain
        from cand c left join tt using (user_id, item_id)),
cpr as (select user_id, gain,
          row_number() over (partition by user_id order by prediction desc, item_id asc) as pos
        from lab qualify pos <= {hi}),
cir as (select user_id, gain, row_number() over (partition by user_id order by gain desc) as pos
        from {ideal} qualify pos <= {hi}),
cpk as (select cpr.user_id, ks.k, sum(gain / log2(pos + 1)) as dcg,
          sum(case when gain >= 3.5 then 1 else 0 end) as hits
        from cpr join ks on cpr.pos <= ks.k group by 1, 2),
cik as (select cir.user_id, ks.k, sum(gain / log2(pos + 1)) as idcg
        from cir join ks on cir.pos <= ks.k group by 1, 2),
cpv as (select cu.user_id, ks.k,
          case when coalesce(cik.idcg, 0) <> 0 then coalesce(cpk.dcg, 0) / cik.idcg end as ndcg,
          coalesce(cpk.hits, 0)::double / ks.k as precision
        from cu cross join ks
        left join cpk on cpk.user_id = cu.user_id and cpk.k = ks.k
        left join cik on cik.user_id = cu.user_id and cik.k = ks.k)
"""

CATALOG_REPORT = """
select 'ndcg' as metric, 'catalog' as protocol, ks.k,
       (select avg(ndcg) from cpv where cpv.k = ks.k) as value from ks
union all
select 'precision', 'catalog', ks.k, (select avg(precision) from cpv where cpv.k = ks.k) from ks
"""

# Supplied per (user, k) over a score table {scores}(user_id, item_id, prediction) and truth.
SUPPLIED_CTES = """
{valid_cte}truth as ({deduped}),
sc as (select user_id, item_id, prediction from {scores}
       where prediction is not null and not isnan(prediction)),
slab as (select sc.user_id, sc.item_id, sc.prediction, coalesce(t.rating, 0.0) as gain
         from sc left join truth t using (user_id, item_id)),
sr as (select user_id, gain,
         row_number() over (partition by user_id order by prediction desc, item_id asc, gain desc) as pos,
         row_number() over (partition by user_id order by gain desc) as ipos
       from slab),
spu as (select sr.user_id, ks.k,
          sum(case when pos <= ks.k then gain / log2(pos + 1) else 0 end) as dcg,
          sum(case when ipos <= ks.k then gain / log2(ipos + 1) else 0 end) as idcg,
          sum(case when pos <= ks.k and gain >= 3.5 then 1 else 0 end) as hits
        from sr cross join ks group by sr.user_id, ks.k),
spv as (select user_id, k, case when idcg <> 0 then dcg / idcg end as ndcg, hits::double / k as precision
        from spu)
"""

SUPPLIED_REPORT = """
select 'ndcg' as metric, 'supplied' as protocol, ks.k,
       (select avg(coalesce(ndcg, 0)) from spv where spv.k = ks.k) as value from ks
union all
select 'precision', 'supplied', ks.k, (select avg(precision) from spv where spv.k = ks.k) from ks
"""

COUNTS_AND_ERRORS = """
select 'n_users' as metric, null::varchar as protocol, null::int as k,
       (select count(distinct user_id) from valid)::double as value
union all select 'n_items', null, null, (select count(distinct item_id) from valid)::double
union all select 'n_ratings', null, null, (select count(*) from valid)::double
union all select 'mse', null, null, (select avg((rating - prediction) * (rating - prediction)) from jap)
union all select 'mae', null, null, (select avg(abs(rating - prediction)) from jap)
"""


def with_ks(lo: int = 1, hi: int = 20) -> str:
    return KS.format(lo=lo, hi=hi)


def catalog_ctes(hi: int = 20, test: str = "test", ideal: str = "lab") -> str:
    return CATALOG_CANDIDATES + scored_catalog_ctes(hi, test, ideal)


def scored_catalog_ctes(hi: int = 20, test: str = "test", ideal: str = "lab") -> str:
    return SCORED_CATALOG_CTES.format(hi=hi, deduped_test=DEDUPED.format(src=test), ideal=ideal)


def supplied_ctes(scores: str = "external_scores", with_valid: bool = True) -> str:
    valid_cte = f"valid as ({VALID}),\n" if with_valid else ""
    return SUPPLIED_CTES.format(valid_cte=valid_cte, deduped=DEDUPED.format(src="valid"), scores=scores)
