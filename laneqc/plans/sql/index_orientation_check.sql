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
), unknown_sum as (
  select RunId, Lane, Barcode, coalesce(sum(Reads), 0)::bigint as Reads from (select s.file_path, s.RunId, u.Lane as Lane, e.key as Barcode, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null) where Lane is not null group by RunId, Lane, Barcode
),
dual as (select distinct RunId, Lane, Sample_ID, split_part(Index_seq, '+', 1) as i7, substr(Index_seq, instr(Index_seq, '+') + 1) as i5
         from samples where regexp_matches(Index_seq, '^[^+]+\+.+$')),
forms as (select RunId, Lane, Sample_ID, 'i5' as Side, i7 || '+' || reverse(translate(i5, 'ACGT', 'TGCA')) as Barcode from dual
          union all select RunId, Lane, Sample_ID, 'i7', reverse(translate(i7, 'ACGT', 'TGCA')) || '+' || i5 from dual)
select f.RunId, f.Lane, f.Sample_ID, f.Side, f.Barcode, u.Reads from forms f join unknown_sum u on u.RunId = f.RunId and u.Lane = f.Lane and u.Barcode = f.Barcode
