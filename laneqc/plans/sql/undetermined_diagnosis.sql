with lane_el as (
  select s.file_path, s.RunId, li, s.ConversionResults[li] as c
  from stats_files s, unnest(generate_series(1, len(s.ConversionResults))) as t(li)
), sample_el as (
  select l.file_path, l.RunId, l.li, si, l.c.LaneNumber as Lane, l.c.DemuxResults[si] as d
  from lane_el l, unnest(generate_series(1, coalesce(len(l.c.DemuxResults), 0))) as t(si)
  where l.c is not null
), samples as (
  select file_path, RunId, li, si, Lane, d.SampleId as Sample_ID, d.SampleName as Sample_Name,
    d.IndexMetrics[1].IndexSequence as Index_seq, d.NumberReads as Num_reads,
    d.IndexMetrics[1].MismatchCounts['0'] as Perfect_barcode,
    d.IndexMetrics[1].MismatchCounts['1'] as One_mismatch, d.Yield as Yield,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.YieldQ30, 0))), 0)::bigint as Yield_q30,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.QualityScoreSum, 0))), 0)::bigint as Qual_score_sum
  from sample_el where d is not null
), folders as (
  select file_path, run_folder from stats_files
), unknown as (
  select run_folder, u.Lane as Lane, split_part(e.key, '+', 1) as u7,
    case when contains(e.key, '+') then substr(e.key, instr(e.key, '+') + 1) else '' end as u5, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null
  union all
  select run_folder, Lane, "index", coalesce(index2, ''), NumReads from (select distinct * from top_unknown_barcodes)
), barcodes as (
  select run_folder, Lane, u7, u5, coalesce(sum(Reads), 0)::bigint as Reads from unknown group by all
), listed as (
  select f.run_folder, s.Lane, split_part(Index_seq, '+', 1) as i7,
    case when contains(Index_seq, '+') then substr(Index_seq, instr(Index_seq, '+') + 1) else '' end as i5
  from samples s join folders f using (file_path) where Index_seq <> ''
  union
  select run_folder, Lane, split_part(IndexSequence, '-', 1),
    case when contains(IndexSequence, '-') then substr(IndexSequence, instr(IndexSequence, '-') + 1) else '' end
  from demux_stats where IndexSequence <> ''
), turned as (
  select *, reverse(translate(i7, 'ACGT', 'TGCA')) as r7, reverse(translate(i5, 'ACGT', 'TGCA')) as r5 from listed
), explained as (
  select b.*, case
    when exists (select 1 from turned t where t.run_folder = b.run_folder and t.Lane is not distinct from b.Lane and t.i7 = u7 and t.i5 = u5) then 'listed'
    when exists (select 1 from turned t where t.run_folder = b.run_folder and t.Lane is not distinct from b.Lane and t.i7 = u7 and t.r5 = u5) then 'i5 reversed'
    when exists (select 1 from turned t where t.run_folder = b.run_folder and t.Lane is not distinct from b.Lane and t.r7 = u7 and t.i5 = u5) then 'i7 reversed'
    when exists (select 1 from turned t where t.run_folder = b.run_folder and t.Lane is not distinct from b.Lane and t.r7 = u7 and t.r5 = u5) then 'both reversed'
    when exists (select 1 from turned t where t.run_folder = b.run_folder and t.Lane is not distinct from b.Lane and t.i5 = u7 and t.i7 = u5) then 'swapped'
    when exists (select 1 from turned t where t.run_folder = b.run_folder and t.i7 = u7 and t.i5 = u5) then 'other lane'
    when regexp_full_match(u7 || u5, 'G+') or regexp_full_match(u7 || u5, 'N+') then 'no signal'
    else 'unexplained' end as Cause
  from barcodes b
)
select run_folder, Lane, Cause, count(*) as N_barcodes, sum(Reads)::bigint as Reads from explained group by all
