select run_folder, Lane, ReadNumber, Yield, Yield_q30,
  case when Yield = 0 then null else Yield_q30::double / Yield * 100 end as Pct_q30,
  case when Yield = 0 then null else S::double / Yield end as Mean_quality
from (
  select run_folder, Lane, ReadNumber, coalesce(sum(Yield), 0)::bigint as Yield,
    coalesce(sum(YieldQ30), 0)::bigint as Yield_q30, coalesce(sum(QualityScoreSum), 0)::bigint as S
  from (select distinct * from quality_metrics)
  group by all
)
