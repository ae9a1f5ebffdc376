select run_folder, Lane, SampleID, ReadNumber, "index", index2,
  case when index2 is null or index2 = '' then "index" else "index" || '-' || index2 end as "Index"
from (select distinct run_folder, Lane, SampleID, ReadNumber, "index", index2 from quality_metrics)
